-- uses: performance_cards, sentiment_measures, strategy_recommendation
SELECT performance_cards.*, positive_pct, neutral_pct, negative_pct, sentiment_ratio, recommendation
FROM performance_cards
JOIN sentiment_measures USING (filter_id)
JOIN strategy_recommendation USING (filter_id)
