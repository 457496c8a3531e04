"""DataFrame -> DataFrame steps of the refinement and the reports built on them."""
