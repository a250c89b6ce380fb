"""Fantasy-points models: preprocessing, MLlib regressors, evaluation and scoring."""
