-- Each latest poll beside model A's vote shares.
-- uses: latest_polls, two_sided_model
SELECT latest_polls.*, branch, voteshare
FROM latest_polls LEFT JOIN two_sided_model USING (contest, side)
