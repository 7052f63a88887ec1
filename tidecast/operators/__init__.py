"""DataFrame-in, DataFrame-out operators: extract, series preparation, features, folds,
fits, forecasts, metrics, selection and reports."""
