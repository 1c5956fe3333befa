"""DataFrame-to-DataFrame operators.  They take and return lazy DataFrames and
never write; sinks and jobs (``reglens.sources``, ``reglens.plans``) do."""
