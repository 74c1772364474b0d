-- Each card's features, with the service of the option in the card's position.
-- uses: service_choices
SELECT release_id, pos, coalesce(feature_no, 0)::INT AS feature_no, code AS service, title, feature
FROM service_cards
LEFT JOIN (
  SELECT card_id, generate_subscripts(features, 1) AS feature_no, unnest(features) AS feature
  FROM service_cards
) USING (card_id)
LEFT JOIN service_choices USING (release_id, pos)
