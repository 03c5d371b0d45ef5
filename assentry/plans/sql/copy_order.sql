-- The order in which copies of an event compete.
datetime NULLS LAST, type NULLS LAST, domain NULLS LAST,
"user".id NULLS LAST, "user".country NULLS LAST, "user".token NULLS LAST
