-- needs: hotspot_markers
SELECT state_key, state, total_crimes, lat, lon FROM hotspot_markers
