-- A cell as a real day, reading 03/04/2020 as 3 April, or null.
list_transform(
    [regexp_replace($cell, '^([\t-\r\x{85}\pZ]*)(\d\d?)/(\d\d?)/', '\1\3/\2/')],
    lambda swapped: @month_first_date(swapped))[1]
