WITH placed AS (
    SELECT DISTINCT event_id, event_timestamp, recipe_id,
           time_bucket(INTERVAL 15 MINUTES, event_timestamp) - to_minutes(back) AS window_start
    FROM viewed_recipes, unnest([0, 15, 30, 45]) shifts(back)
    WHERE epoch_us(loaded_at) - epoch_us(event_timestamp) <= 24 * 3600 * 1e6
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, recipe_id)::INTEGER AS recipe_rank,
       recipe_id, count(*) AS views
FROM placed
GROUP BY window_start, recipe_id
QUALIFY recipe_rank <= 3
