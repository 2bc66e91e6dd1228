"""DataFrame-to-DataFrame operators: normalisation, hierarchy and reports."""
