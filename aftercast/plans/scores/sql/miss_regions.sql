-- uses: temperature_errors, zone_edges
WITH RECURSIVE biased AS (
    SELECT target_day, zone_id, if(avg(temp_error) > 0, 'warm', 'cold') AS side, avg(temp_error) AS bias
    FROM temperature_errors
    GROUP BY target_day, zone_id
    HAVING abs(round(bias, 6)) > 0.5
), boxes AS (
    SELECT zone_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM zone_edges
    GROUP BY zone_id
), placed AS (
    SELECT * FROM biased JOIN boxes USING (zone_id)
), links AS (
    SELECT target_day, a.zone_id AS member, b.zone_id AS neighbour
    FROM placed AS a JOIN placed AS b USING (target_day, side)
    WHERE a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
), reached (target_day, zone_id, member) AS (
    SELECT target_day, zone_id, zone_id FROM biased
    UNION
    SELECT target_day, zone_id, neighbour FROM reached JOIN links USING (target_day, member)
)
SELECT target_day, zone_id, side, bias, min(member) AS region_id, count(*) AS region_zones
FROM biased JOIN reached USING (target_day, zone_id)
GROUP BY ALL
