SELECT seq, concat_ws(' ^ ', coalesce(CAST(id AS VARCHAR), 'null'), coalesce(name, 'null'),
                      coalesce(CAST(age AS VARCHAR), 'null')) AS text FROM student_records
