-- needs: state_intensities
SELECT state, 'hsl(0, 100%, ' || (100 - 50 * intensity) || '%)' AS color FROM state_intensities
