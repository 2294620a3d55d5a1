-- Results of the main sides.
-- uses: poll_shares
SELECT * FROM poll_shares WHERE answer IN ('Belvane', 'Tarwick')
