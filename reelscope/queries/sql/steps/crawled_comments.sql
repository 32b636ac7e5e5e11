-- uses: comment_items
SELECT * FROM comment_items WHERE is_good AND comment_rank <= 200
