"""Model fitting and scoring: split, scaling, over-sampling, boosted trees,
isolation forest and customer segmentation, all as Spark jobs."""
