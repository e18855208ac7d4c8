-- uses: co_play_links
WITH RECURSIVE arcs AS (
    SELECT low AS player_id, high AS partner FROM co_play_links UNION ALL SELECT high, low FROM co_play_links
), reachable AS (
    SELECT player_id, player_id AS reached FROM arcs
    UNION
    SELECT arcs.player_id, reached FROM reachable JOIN arcs ON partner = reachable.player_id
)
SELECT player_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
FROM (SELECT player_id, min(reached) AS group_id FROM reachable GROUP BY player_id)
JOIN (SELECT player_id, count(*) AS links FROM arcs GROUP BY player_id) USING (player_id)
