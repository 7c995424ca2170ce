SELECT * FROM ${cohort_volunteers}
