SELECT publisher_id, path, row_idx,
       CASE WHEN crop IS NOT NULL THEN 'crop'
            WHEN crop_label IS NOT NULL THEN 'unknown_crop'
            WHEN lower(label_b) SIMILAR TO '(semeadura|colheita)[\s\v\x{85}\p{Z}]*\*?' THEN 'activity'
            WHEN lower(label_b) SIMILAR TO 'estado|unidade da federa[çc][ãa]o' THEN 'header'
            WHEN len([c FOR c IN cells[3:] IF c.kind = 'num' AND c.num BETWEEN 2000 AND 2100]) >= 2 THEN 'years'
            WHEN len([c FOR c IN cells[3:] IF c.kind = 'date' AND c.date IS NOT NULL]) >= 1 THEN 'dates'
            ELSE 'other' END AS row_class
FROM {assemble_rows} LEFT JOIN {conform_crops} USING (publisher_id, path, row_idx)
