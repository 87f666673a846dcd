-- One row per modelling row and non-null signal.
SELECT signal_name, month_end, stock_id, x, next_return FROM @model_dataset
UNPIVOT (x FOR signal_name IN (
    stock_return, compound_return_12m, volatility_12m, profitability, leverage))
