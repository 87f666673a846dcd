-- The factor rows with a name, a date and a return, repeats included.
SELECT * FROM @typed_factor_rows
WHERE factor_name IS NOT NULL AND date IS NOT NULL AND "return" IS NOT NULL
