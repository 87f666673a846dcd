-- Once the stream has caught up, its table is the batch job's.
SELECT * FROM @factor_regime_features
