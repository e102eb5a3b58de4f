SELECT id, date, latest - 35 AS last_train_date,
    if(age >= 35, 'train', 'test') AS set_name,
    CASE WHEN age >= 35 THEN 'train' WHEN age >= 28 THEN 'gap' ELSE 'test' END AS strict_set_name,
    CASE
        WHEN age < 35 THEN NULL
        WHEN date > max(date) FILTER (age >= 35) OVER () - 28 THEN 'validation'
        ELSE 'fit'
    END AS inner_set_name
FROM ${_panel}
