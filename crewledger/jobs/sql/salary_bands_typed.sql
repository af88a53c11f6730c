-- uses: bands
SELECT row_id, comp_group, level, step, step_level,
    list_filter(b.titles, lambda item, place: list_position(b.titles, item) = place) AS titles,
    list_filter(b.departments, lambda item, place: list_position(b.departments, item) = place)
        AS departments,
    target AS target_annual_salary_usd, band_start, band_end
FROM bands b
