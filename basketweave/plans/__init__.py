"""Query plan helpers shared by the operators: checkpoints, skew-resistant joins, global ordering, task size limits."""
