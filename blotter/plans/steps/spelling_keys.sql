-- needs: facts
SELECT DISTINCT state, state_key FROM facts WHERE state IS NOT NULL
