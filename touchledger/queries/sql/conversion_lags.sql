-- All lags from first touch, in whole seconds, whose quantiles are estimated.
SELECT outcome, source, list(date_diff('microsecond', visit_ts, conversion_ts) // 1000000) AS lags
FROM attribute_first_touch WHERE outcome <> 'failed' GROUP BY ALL
