-- The polls without free text.
SELECT * EXCLUDE (sponsors, notes, url) FROM polls
