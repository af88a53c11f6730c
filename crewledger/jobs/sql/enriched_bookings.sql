-- uses: enriched_leaders
SELECT b.*, u.* EXCLUDE (id) FROM bookings b JOIN enriched_leaders u ON u.id = b.user_id
