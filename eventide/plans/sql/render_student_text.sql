SELECT seq, 'Student{id=' || coalesce(CAST(id AS VARCHAR), 'null') || ', name=''' || coalesce(name, 'null')
       || ''', age=' || coalesce(CAST(age AS VARCHAR), 'null') || '}' AS text FROM student_records
