-- Results that are not the excluded pollster's.
-- uses: poll_shares
SELECT * FROM poll_shares WHERE pollster IS DISTINCT FROM 'Pollwhistle'
