-- needs: state_intensities
SELECT state, total_crimes, intensity FROM state_intensities
