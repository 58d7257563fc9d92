WITH overall AS (SELECT count(DISTINCT id_viagem) AS n FROM trip_destinations),
visits AS (
    SELECT *, count(*) OVER (PARTITION BY destination) / (SELECT n FROM overall) AS share FROM trip_destinations
),
subsets AS (
    SELECT [a.destination, b.destination] AS members, a.share * b.share AS expected
    FROM visits a JOIN visits b USING (id_viagem)
    WHERE a.destination < b.destination
    UNION ALL
    SELECT [a.destination, b.destination, c.destination], a.share * b.share * c.share
    FROM visits a JOIN visits b USING (id_viagem) JOIN visits c USING (id_viagem)
    WHERE a.destination < b.destination AND b.destination < c.destination
)
SELECT array_to_string(members, ', ') AS destinations, len(members)::INTEGER AS set_size, count(*) AS trips,
       count(*) / (SELECT n FROM overall) / any_value(expected) AS lift
FROM subsets
GROUP BY members
HAVING count(*) >= 3 AND count(*) * 5000 >= (SELECT n FROM overall)
