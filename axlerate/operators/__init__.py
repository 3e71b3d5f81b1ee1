"""DataFrame operators: lags, jerk, resampling, classification, reports and audits."""
