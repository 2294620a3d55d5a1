-- Results that are not national.
-- uses: poll_shares
SELECT * FROM poll_shares WHERE state IS NOT NULL
