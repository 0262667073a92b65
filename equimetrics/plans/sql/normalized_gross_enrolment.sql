-- Gross enrolment with outer spaces trimmed from the key and the key upper-cased.
SELECT upper(trim(region, ' ')) AS region, apk_sd, apk_smp FROM gross_enrolment
