-- A cell without the Unicode white space around it.
regexp_replace($cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
