-- uses: bmi_line
SELECT * FROM bmi_line
