"""DataFrame-to-DataFrame operators: cleaning, imputation, PCA weighting, scoring, segmentation,
movers, ranking, order statistics, revisions and dashboard selections."""
