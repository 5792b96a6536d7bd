"""DataFrame-to-DataFrame operators: cohort, vitals, notes, topics, phenotype, models and metrics."""
