-- A drained stream gives what one load of everything does.
SELECT visit_id, load_seq, export_day, visit_ts, client_id, page_views, duration FROM load_visits
