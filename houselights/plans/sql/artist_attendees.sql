SELECT person_id, first_name, surname1
FROM person
SEMI JOIN artist USING (person_id)
SEMI JOIN attendance USING (person_id)
