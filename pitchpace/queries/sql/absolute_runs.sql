SELECT * EXCLUDE (definition) FROM runs_by_definition WHERE definition = 'flat'
