SELECT * FROM {{rated_answers}}
