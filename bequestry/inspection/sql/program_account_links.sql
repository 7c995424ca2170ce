SELECT program_id, program_name, account_id FROM ${extract_programs}
