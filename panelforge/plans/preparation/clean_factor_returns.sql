-- The last valid return of each factor and date.
SELECT factor_name, date, "return", n_stocks FROM @valid_factor_rows
QUALIFY row_number() OVER (PARTITION BY factor_name, date ORDER BY ord DESC) = 1
