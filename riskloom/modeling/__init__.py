"""Credit default model: splitting, encoding, imputation, boosting, evaluation and explanation."""
