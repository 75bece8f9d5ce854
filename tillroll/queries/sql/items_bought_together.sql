-- uses: basket_members
SELECT a.name AS name_a, b.name AS name_b, count(*) AS together, a.baskets AS count_a, b.baskets AS count_b,
       count(*) * (SELECT count(DISTINCT check_id) FROM basket_members) / (a.baskets * b.baskets) AS lift
FROM basket_members a JOIN basket_members b ON a.check_id = b.check_id AND a.name < b.name
GROUP BY a.name, b.name, a.baskets, b.baskets HAVING count(*) >= 5
