-- Each booking on each of its coming workdays.
-- uses: open_bookings, coming_workdays
SELECT * FROM open_bookings JOIN coming_workdays ON day BETWEEN first_day AND last_day
