-- Cleaning a stream gives the same rows as cleaning the table.
FROM ${clean_observations}
