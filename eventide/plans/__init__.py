"""Jobs over stored tables. Each takes a session and the folder holding the tables
(plus parameters) and returns the job's result as a DataFrame."""
