-- uses: category_modes
SELECT * FROM category_modes
