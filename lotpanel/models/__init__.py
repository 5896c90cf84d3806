"""Model training and scoring on Spark ML: temporal split, feature encoding fitted on
train rows only, boosted trees, a seeded hyper-parameter search, a two-stage model,
a fixed-weight ensemble, persistence and scoring with persisted pipelines."""
