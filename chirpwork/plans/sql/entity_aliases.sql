SELECT entity, list_filter([lower(entity), string_split_regex(lower(entity), ' +')[2]], lambda x: x IS NOT NULL) AS aliases FROM candidates
