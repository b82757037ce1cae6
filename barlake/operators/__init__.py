"""DataFrame -> DataFrame operators: bars, ticks, time series, warrants, fundamentals,
universe, filings, audits, ranking and positions."""
