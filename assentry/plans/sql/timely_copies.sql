-- Complete rows whose own time lies within a day of their arrival hour.
SELECT * FROM ({{flat_copies}}) WHERE abs(date_diff('second', arrived, happened)) <= 86400
