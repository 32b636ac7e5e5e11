-- uses: dated_selection
SELECT * FROM dated_selection WHERE in_channels AND in_buckets
