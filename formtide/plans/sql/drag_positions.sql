-- The slider position that each move inside a drag asks for.
-- uses: pointer_episodes
SELECT m.event_id, load_id, episode, d.base - 2 * (m.x::BIGINT - d.x) AS target
FROM pointer_episodes m JOIN pointer_episodes d USING (load_id, episode)
WHERE m.kind = 'move' AND d.kind = 'down' AND m.end_place IS NOT DISTINCT FROM d.end_place
