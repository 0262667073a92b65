-- Gross enrolment rows exactly as stored.
SELECT region, apk_sd, apk_smp FROM gross_enrolment
