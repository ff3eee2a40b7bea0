FROM $form101
