"""Staff jobs covering instructor salaries, reporting lines, projects and the change feed."""
