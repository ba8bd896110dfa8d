-- needs: state_intensities
SELECT state, 5 + 15 * intensity AS radius FROM state_intensities
