SELECT * FROM ${extract_programs} WHERE program_name ILIKE '%volunteer%'
