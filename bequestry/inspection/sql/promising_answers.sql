SELECT * FROM ${answers_mentioning_intent} INTERSECT ALL SELECT * FROM ${answers_without_refusal}
