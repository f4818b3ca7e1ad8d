"""An explainable additive model: a prediction is an intercept plus one looked-up score per feature or feature pair."""
