SELECT outlet_id, fetched_at, outcome, if(outcome = 'ok', len(instants), 0) AS readings FROM parsed_answers
