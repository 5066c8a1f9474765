-- Loading in several steps gives what one load of everything does.
SELECT * FROM load_visits
