-- Same-state facility pairs that share at least seven tenths of the distinct words of their names: all pairs are compared.
WITH o AS (SELECT *, list_distinct(regexp_extract_all(upper(name), '[\p{L}\p{N}]+')) AS words FROM ({order_facility_inventory})),
b AS (SELECT *, list_distinct(regexp_extract_all(upper(facility), '[\p{L}\p{N}]+')) AS words FROM ({claim_facility_inventory})),
j AS (
  SELECT o.facility_id, o.name, o.facility_state, b.location_key, b.facility AS dw_facility_name,
         len(list_intersect(o.words, b.words)) AS shared, len(o.words) + len(b.words) AS both_sides
  FROM o JOIN b ON o.facility_state = b.state
)
SELECT j.facility_id, j.name, j.facility_state, j.location_key, j.dw_facility_name, shared::INTEGER AS shared_words,
       shared / (both_sides - shared) AS similarity, (p.order_facility_id IS NOT NULL)::INTEGER AS proposed
FROM j LEFT JOIN ({facility_crosswalk_proposal}) p ON p.order_facility_id = j.facility_id AND p.dw_location_key = j.location_key
WHERE shared > 0 AND 10 * shared >= 7 * (both_sides - shared)
